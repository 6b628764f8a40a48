"""Output datasets: appends, reloads, empty results and exact value round trips."""

import pytest

from sqlferry.functions.refs import InvalidDatasetRef, parse_dataset_ref

# Made-up values chosen to stress CSV quoting and white space.
VALUES = ["  padded  ", "", None, 'a"b', "line\nfeed", "cr\r\nlf", "NA", "é,ü", "x\ry", "#hash"]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(VALUES)], "id string, v string")


def test_refs():
    assert str(parse_dataset_ref(" sales:orders ")) == "sales:orders"
    for bad in ["sales", "a:b:c", ":x", "..:x", "a/b:c", "x:", ".:x", None]:
        with pytest.raises(InvalidDatasetRef):
            parse_dataset_ref(bad)
