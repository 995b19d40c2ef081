"""Test that executors list and read books, producing the same lines as Spark's text reader."""

from tallyglot.sources import folders
from tests.support.frames import collect_sorted_rows, write_files


def test_scan_does_not_list_books_on_driver(spark, tmp_path, monkeypatch):
    # Synthetic data: stray byte order marks, mixed line endings and invalid bytes.
    bom = "\N{BYTE ORDER MARK}"
    mixed_endings = f"{bom}a\r\n{bom}b\rc\n\nd\x0be\x85"
    texts = [mixed_endings, b"\xff\xd0\n\x80", f"{bom}\n", bom, "", "\r"]
    write_files(tmp_path, {f"en/{i}.txt": text for i, text in enumerate(texts)})
    lines_df = folders.scan_corpus(spark, str(tmp_path), ["en"])
    assert not any(path.endswith(".txt") for path in lines_df.inputFiles())

    monkeypatch.setattr(folders, "arrow_can_open", lambda *_: False)
    fallback_df = folders.scan_corpus(spark, str(tmp_path), ["en"])
    assert lines_df.columns == fallback_df.columns
    assert collect_sorted_rows(lines_df.drop("modified_at")) == collect_sorted_rows(
        fallback_df.drop("modified_at")
    )
