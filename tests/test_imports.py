"""Raw file import, catalog refresh from pages, and clean-up of old versions."""

from __future__ import annotations

from datetime import datetime

from reelrank.plans import raw_files
from reelrank.sources.tables import SCHEMAS
from reelrank.sources.writers import VersionedTable, list_versions, publish_version, read_latest

# Made-up title page; {media} is the part that a broken page lacks.
PAGE = """<div class="sc-80d4314-0"><h1>New &amp; Bold</h1><a class="ipc-link">2001</a><div><ul><li>1h</li></ul></div>
<span class="sc-7ab21ed2-1">8.5</span></div><div class="ipc-chip-list__scroller"><span class="ipc-chip__text">Drama</span></div>{media}"""
MEDIA = '<div class="ipc-media"><img srcset="small.jpg 1x, large.jpg 2x"></div>'
PLOT = '<ul id="plot-summaries-content"><li><p>A plot.</p></li></ul>'


def test_raw_files_keep_quotes_breaks_and_empty_texts(spark, tmp_path):
    files = {
        "movies.csv": 'movie_id,title,genres\n7,"Say ""hi"", \\you\nthere ",\n2,"",Drama\n',
        "links.csv": "movie_id,imdb_id,tmdb_id\n7,0012,\n",
        "rating_log.csv": "user_id,movie_id,rating,ts\n1,7, 4.0 ,5\n",
        "tag_log.csv": "user_id,movie_id,tag,ts\n",
        "title_meta.json": '[\n  {"imdb_id": "0012", "genres": ["Ab", "C"],\n   "title": null},\n  {"imdb_id": "3"}\n]',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    for _ in range(2):
        report = raw_files.import_raw_files(spark, str(tmp_path), str(tmp_path / "out"))
        got = {(r.file, r.column_name): tuple(r)[2:] for r in report.collect()}
        assert got["movies", "movie_id"] == (2, 0, None, 2, 7)
        assert got["movies", "title"] == (2, 0, len('Say "hi", \\you\nthere '), None, None)
        assert got["movies", "genres"] == (2, 1, 5, None, None)
        assert got["links", "imdb_id"] == (1, 0, 4, None, None)
        assert got["rating_log", "rating"] == (1, 0, 5, None, None)
        assert got["tag_log", "tag"] == (0, 0, 0, None, None)
        assert got["title_meta", "genres"] == (2, 1, 3, None, None)
        assert got["title_meta", "harvested_at"] == (2, 2, None, None, None)
        assert len(got) == sum(len(spark.createDataFrame([], SCHEMAS[f]).columns) for f in (*raw_files.CSV_FILES, *raw_files.JSON_FILES))


def test_clean_up_removes_own_superseded_versions_only(spark, tmp_path):
    root = str(tmp_path / "table")
    publish_version(spark.range(1), root)
    table = VersionedTable(spark, root)
    assert [table.publish(spark.range(n)) for n in (2, 3)] == [2, 3]
    (tmp_path / "table" / "version-0000000009").mkdir()
    assert table.remove_superseded() == [2] and table.remove_superseded() == []
    assert list_versions(spark, root) == [1, 3] and read_latest(spark, root).count() == 3
    assert list_versions(spark, root, committed_only=False) == [1, 3, 9]
