"""Index-page links and landing-folder listings, on made-up pages and paths."""

import datetime as dt

from marquee.sources import index_pages, landing

PAGE = (
    '<html><head><link href="a.tsv.gz" rel="alternate"></head><body>'
    '<a href="a.tsv.gz">a</a><a href="a.tsv.gz">again</a>'
    "<A HREF='b.tsv.gz?x=1&amp;y=2'>b</A><a class=dl href=c.tsv.gz>c</a>"
    '<a name=x>no link</a><a href="A.TSV.GZ">upper</a><a href>empty</a>'
    '<!-- <a href="hidden.tsv.gz">x</a> --><script>var s = \'<a href="script.tsv.gz">\';</script>'
    '<style>a[href="style.tsv.gz"] {}</style><a href="../d/e.tsv.gz.md5">md5</a></body></html>'
)


def test_links_in_page_order(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>no anchors</p>")], "page_id bigint, html string")
    got = [(r.page_id, r.position, r.href) for r in index_pages.extract_file_links(pages).collect()]
    assert got == [
        (1, 1, "a.tsv.gz"),
        (1, 2, "a.tsv.gz"),
        (1, 3, "b.tsv.gz?x=1&y=2"),
        (1, 4, "c.tsv.gz"),
        (1, 5, "../d/e.tsv.gz.md5"),
    ]


def listing(spark, rows):
    return spark.createDataFrame(rows, "path string, length bigint, modificationTime timestamp")


def ts(day, hour=4):
    return dt.datetime(2025, 3, day, hour)


def test_manifest_and_delivery_checks(spark):
    rows = [
        ("/landing/m1/2025-03-01/title.basics.tsv.gz", 10, ts(1)),
        ("/landing/m1/2025-03-01/title.basics.tsv.gz", 12, ts(3)),
        ("/landing/m1/2025-03-01/title.basics.tsv.gz.md5", 1, ts(1)),
        ("/landing/m1/2025-03-01/TITLE.AKAS.TSV.GZ", 5, ts(1)),
        ("/landing/m1/2025-03-01/name.basics.tsv", 5, ts(1)),
        ("/landing/m1/2025-03-02/title.basics.tsv.gz", 11, ts(2, 23)),
        ("/landing/m1/2025-02-28/title.basics.tsv.gz", 9, ts(5)),
        ("/landing/m1/2025-03-02/old.title.crew.tsv.gz", 3, ts(2)),
        ("/landing/m1/2025-03-02/README.txt", 3, ts(2)),
    ]
    manifest = landing.dump_manifest(listing(spark, rows))
    got = {r.path: (r.mirror, r.dump_date, r.table_name, r.length) for r in manifest.collect()}
    assert got == {
        "/landing/m1/2025-03-01/title.basics.tsv.gz": ("m1", dt.date(2025, 3, 1), "title_basics", 12),
        "/landing/m1/2025-03-02/title.basics.tsv.gz": ("m1", dt.date(2025, 3, 2), "title_basics", 11),
        "/landing/m1/2025-02-28/title.basics.tsv.gz": ("m1", dt.date(2025, 2, 28), "title_basics", 9),
        "/landing/m1/2025-03-02/old.title.crew.tsv.gz": ("m1", dt.date(2025, 3, 2), "old_title_crew", 3),
    }
    latest = {(r.mirror, r.table_name): r.dump_date for r in landing.latest_dump_per_table(manifest).collect()}
    assert latest[("m1", "title_basics")] == dt.date(2025, 3, 2)
    late = {r.path: r.days_late for r in landing.late_dump_files(manifest).collect()}
    assert late == {"/landing/m1/2025-03-01/title.basics.tsv.gz": 2, "/landing/m1/2025-02-28/title.basics.tsv.gz": 5}
    missing = {(r.dump_date.day, r.file_name) for r in landing.missing_dump_files(listing(spark, rows)).collect()}
    assert (1, "title.basics.tsv.gz") not in missing
    assert (1, "title.akas.tsv.gz") in missing and (1, "name.basics.tsv.gz") in missing
    assert len([m for m in missing if m[0] == 2]) == 6
