"""CSV files with line breaks inside quoted values, cut into small blocks, equal Spark's own reading of whole files."""

import os
import tempfile

import pytest

from frameyard.sources.io import read_feed_csv

COLUMNS = ("a", "b", "c")
# Made-up files: values longer than a block, quotes at its edges, a header of two lines, blank lines.
FILES = {
    "values": 'a,b,c\n1,"x\ny",3\n"",,"say ""hi"""\n\n4,5,"a long\n\n\nvalue, with\na comma and ""\nquotes"""\n7,8,9',
    "returns": 'a,b,c\r\n1,"x\r\ny",3\r\n4,,"z"\r\n',
    "header": '"a\n1",b,c\n1,"2\n",3\n',
    "only_header": "a,b,c\n",
    "empty": "",
}


@pytest.fixture()
def small_blocks(spark):
    changed = {"spark.sql.files.maxPartitionBytes": "16", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _folder(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-csv-")
    with open(os.path.join(folder, "part.csv"), "w", newline="") as f:
        f.write(text)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", FILES)
def test_blocks_give_the_rows_of_the_whole_file(spark, name, request):
    folder = _folder(FILES[name])
    whole = _rows(spark.read.schema("a string, b string, c string").options(header=True, quote='"', escape='"', emptyValue="", nullValue="\0", multiLine=True).csv(folder))
    assert _rows(read_feed_csv(spark, folder, columns=COLUMNS, multiline=True)) == whole
    if name in ("values", "returns"):
        request.getfixturevalue("small_blocks")
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        assert _rows(read_feed_csv(spark, folder, columns=COLUMNS, multiline=True)) == whole


@pytest.mark.parametrize("row", ['1,"2\n"', '1,"2\n",3,4', " "])
def test_a_row_with_too_few_or_many_values_fails(spark, row):
    with pytest.raises(Exception, match="MALFORMED"):
        read_feed_csv(spark, _folder(f"a,b,c\n1,2,3\n{row}\n"), columns=COLUMNS, multiline=True).select("a").collect()


def test_no_row_of_a_long_file_is_lost(spark):
    folder = _folder("a,b,c\n" + "".join(f'{i},"x\n{i}",\n' for i in range(25_000)))
    assert {int(r.a) for r in read_feed_csv(spark, folder, columns=COLUMNS, multiline=True).collect()} == set(range(25_000))
