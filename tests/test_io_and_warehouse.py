"""Delimited files, the warehouse layers, published views and SQL.

Files are written by the test itself from small made-up rows, including the
awkward values real dumps carry."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import warehouse as W
from marquee.plans.warehouse import CLEAN, RAW, Warehouse
from marquee.schemas import CATALOGUE_TABLES
from marquee.sources import delimited

NN = "\\N"


def write_dump(path, header, rows):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for row in rows:
            f.write("\t".join(row) + "\n")


def test_dump_scan_keeps_text(spark, tmp_path):
    # made-up rows with a stray header line, quotes, placeholders and an empty field
    rows = [["tt1", '"Open', NN], ["tconst", "title", "year"], ["tt2", "A\\N", ""], ["tt3", " None ", "007"]]
    path = str(tmp_path / "t.tsv.gz")
    write_dump(path, ["tconst", "title", "year"], rows)
    got = [tuple(r) for r in delimited.read_dump(spark, path).collect()]
    assert got == [("tt1", '"Open', NN), ("tconst", "title", "year"), ("tt2", "A\\N", None), ("tt3", " None ", "007")]


def test_dump_scan_fails_on_ragged_lines(spark, tmp_path):
    path = str(tmp_path / "bad.tsv.gz")
    write_dump(path, ["a", "b", "c"], [["1", "2"]])
    with pytest.raises(Exception):
        delimited.read_dump(spark, path).collect()


def test_csv_round_trip(spark, tmp_path):
    # made-up values that break naive CSV handling
    values = [("a,b", 'q"uote', "line\nbreak", " outer ", NN, None), ("Amélie", '"Open', "NA", "None", "007", "x")]
    df = spark.createDataFrame(values, "a string, b string, c string, d string, e string, f string")
    folder = str(tmp_path / "csv")
    delimited.write_csv(df, folder)
    delimited.write_csv(df, folder)
    back = delimited.read_csv(spark, folder)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(values, key=str)
    first_lines = [open(os.path.join(folder, p), encoding="utf-8").readline() for p in os.listdir(folder) if p.startswith("part-")]
    assert all(line == "a,b,c,d,e,f\n" for line in first_lines if line)


def test_inferred_csv_types(spark, tmp_path):
    df = spark.createDataFrame([("tt1", "7", "29"), ("tt2", "7.5", "569")], "tconst string, averageRating string, numVotes string")
    delimited.write_csv(df, str(tmp_path / "r"))
    back = delimited.read_csv(spark, str(tmp_path / "r"), infer_types=True)
    assert back.dtypes == [("tconst", "string"), ("averageRating", "double"), ("numVotes", "int")]


def landing_folder(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    write_dump(folder / "title.basics.tsv.gz", ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes", "genres"],
               [["tt1", "movie", "None", "None", "0", "1999", NN, "90", "Drama"], ["tt2", "movie", "B", "B", "0", NN, NN, "abc", NN]])
    write_dump(folder / "title.ratings.tsv.gz", ["tconst", "averageRating", "numVotes"], [["tt1", "8.0", "201"], ["tt2", "7", "300"]])
    headers = {
        "name.basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
        "title.principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
        "title.episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
        "title.crew": ["tconst", "directors", "writers"],
        "title.akas": ["titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"],
    }
    for name, header in headers.items():
        write_dump(folder / f"{name}.tsv.gz", header, [])
    (folder / "notes.txt").write_text("made up for the test\n")
    (folder / "title.basics.tsv.gz.md5").write_text("0\n")
    return str(folder)


def test_load_directory_and_clean_layer(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    landing = landing_folder(tmp_path)
    first = sorted(map(tuple, wh.load_directory(landing).collect()))
    second = sorted(map(tuple, wh.load_directory(landing).collect()))
    assert first == second
    assert [r for r in first if r[1]] == [("title_basics", 2, 9), ("title_ratings", 2, 3)]
    assert len(first) == 7
    basics = wh.build_clean_layer()
    assert basics.where(F.col("tconst") == "tt2").first().runtimeMinutes is None
    assert wh.table(RAW, "title_basics").where(F.col("startYear") == NN).count() == 1
    # an existing clean table is kept unless refreshed
    wh.replace_table(wh.table(CLEAN, "title_basics").limit(1), CLEAN, "title_basics")
    assert wh.build_clean_layer().count() == 1
    assert wh.build_clean_layer(refresh=True).count() == 2


def test_dumps_beyond_the_catalogue_are_cleaned_too(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace_table(spark.createDataFrame([("a", NN), ("b", "?")], "id string, note string"), RAW, "title_extra")
    wh.build_clean_layer()
    assert {r.id: r.note for r in wh.table(CLEAN, "title_extra").collect()} == {"a": None, "b": "?"}
    wh.build_clean_layer(refresh=True, placeholder="?")
    assert {r.id: r.note for r in wh.table(CLEAN, "title_extra").collect()} == {"a": NN, "b": None}
    assert "clean.title_extra" in wh.open()


def test_failed_ratings_merge_leaves_the_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace_table(spark.createDataFrame([("tt1", 7.0, 10)], "tconst string, averageRating double, numVotes long"), CLEAN, "title_ratings")
    columns = "tconst string, averageRating string, numVotes string, dumpDate date, loadedAt timestamp"

    def delivery(rating):
        day = dt.date(2026, 1, 1)
        return spark.createDataFrame([("tt1", rating, "12", day, dt.datetime(2026, 1, 2))], columns)

    wh.upsert_current_ratings(delivery("7.5"))
    broken = delivery("9.0").withColumn("tconst", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        wh.upsert_current_ratings(broken)
    assert spark.table("clean.current_ratings").first().averageRating == 7.5
    assert wh.upsert_current_ratings(delivery("8.0")).first().averageRating == 8.0
    spark.sql("DROP TABLE clean.current_ratings")
    assert "clean.current_ratings" in Warehouse(spark, str(tmp_path / "wh")).open()
    assert spark.table("clean.current_ratings").first().averageRating == 8.0


def test_colliding_table_names_rejected(spark, tmp_path):
    folder = tmp_path / "clash"
    (folder / "a").mkdir(parents=True)
    write_dump(folder / "title.crew.tsv.gz", ["tconst"], [["tt1"]])
    write_dump(folder / "a" / "title.crew.tsv.gz", ["tconst"], [["tt2"]])
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path / "wh")).load_directory(str(folder))


def test_replace_table_never_appends(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([("tt1", "8"), ("tt1", "8")], "tconst string, v string")
    wh.replace_table(df, RAW, "t")
    assert wh.replace_table(df, RAW, "t").count() == 2
    assert spark.table("raw.t").count() == 2


def test_full_refresh_is_idempotent(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    landing = landing_folder(tmp_path)
    first = sorted(map(tuple, wh.run_full_refresh(landing).collect()))
    second = sorted(map(tuple, wh.run_full_refresh(landing).collect()))
    assert first == second == [("B", 7.0, None, 300), ("None", 8.0, "Drama", 201)]
    for name in ("media_type_ratings", "highest_ratings_genres", "tv_seasons_max"):
        spark.table(name).collect()


def test_a_refresh_opens_each_raw_table_once(spark, tmp_path, monkeypatch):
    wh, reader, opened = Warehouse(spark, str(tmp_path / "wh")), type(spark.read), []
    parquet = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, path: opened.append(path) or parquet(self, path))
    wh.run_full_refresh(landing_folder(tmp_path))
    assert sorted(path for path in opened if "/wh/raw/" in path) == sorted(wh.path(RAW, name) for name in CATALOGUE_TABLES)
    # The types in the catalog are those of the files.
    for layer in (RAW, CLEAN):
        assert all(spark.table(f"{layer}.{name}").schema == parquet(spark.read, wh.path(layer, name)).schema for name in CATALOGUE_TABLES)


def test_bound_parameter_is_one_string(spark, tmp_path):
    spark.createDataFrame([("tt1", "None", "movie"), ("tt2", "x' OR '1'='1", "movie")], "tconst string, primaryTitle string, titleType string").createOrReplaceTempView("title_basics")
    assert W.run_sql(spark, W.TITLE_BY_NAME, {"p": "x' OR '1'='1"}).collect()[0].tconst == "tt2"
    assert W.run_sql(spark, W.TITLE_BY_NAME, {"p": "None"}).collect()[0].tconst == "tt1"
    with pytest.raises(Exception):
        W.run_sql(spark, "SELECT nope FROM title_basics").collect()


def test_partitioned_credits_rerun(spark, tmp_path):
    df = spark.createDataFrame([("tt1", "actor"), ("tt2", None), ("tt3", "actor")], "tconst string, category string")
    folder = str(tmp_path / "credits")
    W.write_partitioned_credits(df, folder)
    got = {r.category: r.rows for r in W.write_partitioned_credits(df, folder).collect()}
    assert got == {"actor": 2, None: 1}
    assert sorted(p for p in os.listdir(folder) if p.startswith("category=")) == ["category=__HIVE_DEFAULT_PARTITION__", "category=actor"]


def test_catalogue_jobs_write_tables(spark):
    from conftest import data_root

    root = data_root("sf0.001")
    first = W.build_clean_layer(spark, root).count()
    assert W.build_clean_layer(spark, root).count() == first
    counts = {r.view_name: r.row_count for r in W.register_views(spark, root).collect()}
    assert set(counts) == set(W.V.VIEW_NAMES)
    assert counts == {r.view_name: r.row_count for r in W.export_views(spark, root).collect()}
    upserted = W.current_ratings_table(spark, root).collect()
    assert sorted(upserted) == sorted(W.current_ratings_table(spark, root).collect())
    assert set(CATALOGUE_TABLES) <= {t.name for t in spark.catalog.listTables("clean")}


def test_reopening_registers_stored_tables(spark, tmp_path):
    location = str(tmp_path / "wh")
    Warehouse(spark, location).load_directory(landing_folder(tmp_path))
    Warehouse(spark, location).build_clean_layer()
    spark.sql("DROP TABLE IF EXISTS clean.title_basics")
    spark.sql("DROP TABLE IF EXISTS raw.title_basics")
    found = Warehouse(spark, location).open()
    assert "raw.title_basics" in found and "clean.title_basics" in found
    assert spark.table("clean.title_basics").count() == 2


def test_quarantine_tables_partition_the_input(spark, tmp_path):
    from conftest import data_root

    root = data_root("sf0.01")
    wh = Warehouse(spark, str(tmp_path / "wh"), raw_root=root)
    bad = wh.write_validated_titles()
    valid = spark.table("quality.title_basics_valid")
    raw = wh.table(RAW, "title_basics")
    assert valid.count() + bad.count() == raw.count()
    assert valid.unionByName(bad.drop("reason")).exceptAll(raw).count() == 0
    bad_credits = wh.write_validated_credits()
    valid_credits = spark.table("quality.title_principals_valid")
    distinct = wh.table(RAW, "title_principals").distinct()
    assert valid_credits.count() + bad_credits.count() == distinct.count()
    assert bad_credits.where(F.col("tconst") == "tconst").first().reason == "bad_title_id"


def test_many_tasks_parse_a_gzip_dump(spark, tmp_path, monkeypatch):
    """Made-up rows: a quote, a carriage return, an empty field, a blank line and a second header."""
    monkeypatch.setattr(delimited, "LINES_TOGETHER", 10)
    lines = ["a\tb"] + [f'"{i}\tx\r' for i in range(200)] + ["\t7", "", "a\tb", "\\N\t 1 "]
    path = str(tmp_path / "made.up.tsv.gz")
    with gzip.open(path, "wb") as f:
        f.write("\n".join(lines).encode() + b"\n")
    rows = delimited.read_gzip_dump(spark, path, partitions=4)
    assert rows.rdd.getNumPartitions() == 4
    assert sorted(map(str, rows.collect())) == sorted(map(str, delimited.read_dump(spark, path).collect()))
    assert rows.count() == 203
    with gzip.open(path, "ab") as f:
        f.write(b"one field\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        delimited.read_gzip_dump(spark, path).collect()


def test_one_task_only_inflates_a_gzip_dump(spark, tmp_path, monkeypatch):
    """Made-up rows in two gzip members: letters beyond ASCII, a broken one, a line longer than a block, no last line feed."""
    path = str(tmp_path / "made.up.tsv.gz")
    lines = [b"a\tb", b"\xc3\xa9\t1", b"\xff\t", b"long\t" + b"x" * 300, b"\t ", *(b"%d\tmore" % i for i in range(50))]
    with open(path, "wb") as f:
        f.write(gzip.compress(b"\n".join(lines[:3]) + b"\n") + gzip.compress(b"\n".join(lines[3:])))
    expected = sorted(map(str, delimited.read_dump(spark, path).collect()))
    assert sorted(map(str, delimited.read_gzip_dump(spark, path).collect())) == expected
    monkeypatch.setattr(delimited, "BLOCK", 100)
    blocks = [lines for batch in delimited.inflated(path) for lines in batch["lines"].to_pylist()]
    assert b"".join(blocks) == b"\n".join(lines[1:]) and 2 < len(blocks) < 10
    assert all(block.endswith(b"\n") for block in blocks[:-1])
    monkeypatch.setattr(delimited, "tasks_can_open", lambda _: False)
    assert sorted(map(str, delimited.read_gzip_dump(spark, path).collect())) == expected


def test_lines_are_compressed_between_tasks(spark, tmp_path, monkeypatch):
    """Made-up rows in several blocks."""
    monkeypatch.setattr(delimited, "BLOCK", 10_000)
    path, rows = str(tmp_path / "made.up.tsv.gz"), [[f"tt{i:07d}", "actor", NN] for i in range(5000)]
    write_dump(path, ["tconst", "category", "job"], rows)
    sent = list(delimited.compressed(delimited.inflated(path)))
    size, packed = (sum(sum(f(batch)) for batch in sent) for f in (lambda b: b["size"].to_pylist(), lambda b: map(len, b["lines"].to_pylist())))
    assert size == sum(len("\t".join(row)) + 1 for row in rows) and packed < size / 3
    assert sorted(map(list, delimited.read_gzip_dump(spark, path).collect())) == rows
