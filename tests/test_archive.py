import bz2

import pytest

from echoterms.sources import posts

# Made up for the test: odd line ends, a byte order mark, blank lines, broken bytes, and an empty file.
FILES = {
    "a/1.json.bz2": b'{"id": 1}\n\n{"id": 2}\r\n{"id": 3}\r{"id": 4}',
    "a/b/2.json.bz2": b"\xef\xbb\xbfmarked\nbroken \xff byte\n",
    "a/b/3 %.json.bz2": b"",
    "a/b/4.json.bz2": b"a longer line of text\n" * 9000,
}


@pytest.fixture
def archive(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        half = len(content) // 2
        path.write_bytes(bz2.compress(content[:half]) + bz2.compress(content[half:]))
    (tmp_path / "a" / "notes.txt").write_text("not a capture\n")
    return str(tmp_path)


@pytest.mark.parametrize("whole", [1 << 20, 150, 0])
def test_archive_files_of_any_size_give_the_lines_of_the_text_reader(spark, archive, monkeypatch, whole):
    monkeypatch.setattr(posts, "WHOLE_FILE", whole)
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.bz2").text(archive)
    expected = text.selectExpr("hex(value)", f"replace(_metadata.file_path, 'file:{archive}/', '')")
    found = posts.read_archive(spark, archive).selectExpr("hex(line)", "source_path")
    assert sorted(found.collect()) == sorted(expected.collect()) and found.count() > 9000


def test_small_archive_files_are_not_opened_by_the_text_reader(spark, archive):
    plan = posts.read_archive(spark, archive)._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan or "BinaryFile" in plan
    assert "FileScan text" not in plan
