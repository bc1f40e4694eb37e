"""Loading exports: shard-by-shard idempotence, quarantine and file round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from courselens.plans import keywords as K
from courselens.plans import view_loader as V
from courselens.sources.files import read_text_files, read_view_shards

from conftest import assert_same_rows, check_against_sql, data_dir, odd_dir, rows_of, sql_rows


def test_load_all_at_once_matches_sql(spark):
    for path in (data_dir("sf0.001"), odd_dir()):
        check_against_sql(V.run_load_chapter_views(spark, path), path, V.LOAD_CHAPTER_VIEWS_SQL)


def test_loads_in_any_order_and_repeated_agree(spark):
    path = odd_dir()
    views = spark.read.parquet(f"{path}/chapter_views.parquet")
    shards = sorted(r.shard for r in views.select("shard").distinct().collect())
    assert len(shards) > 1
    table = tempfile.mkdtemp(prefix="views-table-")
    order = list(reversed(shards)) + shards[:1] + shards
    for shard in order:
        V.stage_load(views.where(F.col("shard") == shard), table)
    result = V.publish_views(spark, table)
    assert_same_rows(rows_of(result), sql_rows(path, V.LOAD_CHAPTER_VIEWS_SQL))
    quarantined = V.quarantined_rows(spark, table)
    assert quarantined.count() == views.where("chapter_id IS NULL OR viewed_at IS NULL").count()
    assert quarantined.where("reason IS NULL").count() == 0


def test_csv_shards_round_trip(spark):
    path = data_dir("sf0.001")
    views = spark.read.parquet(f"{path}/chapter_views.parquet")
    folder = tempfile.mkdtemp(prefix="shards-")
    # Write each shard as a headerless CSV file named like the export.
    for row in views.select("shard").distinct().collect():
        part = views.where(F.col("shard") == row.shard).drop("shard").toPandas()
        part = part.astype({"user_id": "Int64", "chapter_id": "Int64"})
        part.to_csv(os.path.join(folder, row.shard), header=False, index=False, date_format="%Y-%m-%d %H:%M:%S.%f")
    loaded = read_view_shards(spark, os.path.join(folder, "views-*.csv"))
    table = tempfile.mkdtemp(prefix="views-table-")
    result = V.load_and_publish(loaded, table)
    assert_same_rows(rows_of(result), sql_rows(path, V.LOAD_CHAPTER_VIEWS_SQL))


def test_subtitle_files_round_trip(spark):
    path = data_dir("sf0.001")
    lines = spark.read.parquet(f"{path}/subtitle_lines.parquet").toPandas()
    folder = tempfile.mkdtemp(prefix="srt-")
    for name, group in lines.groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(group.sort_values("line_no").line) + "\n")
    read = read_text_files(spark, os.path.join(folder, "*.srt"))
    assert_same_rows(rows_of(read), [tuple(r) for r in lines[["file_name", "line_no", "line"]].itertuples(index=False)])
    stop = spark.read.parquet(f"{path}/stopwords.parquet")
    assert_same_rows(rows_of(K.top_keywords(read, stop)), sql_rows(path, K.TOP_KEYWORDS_SQL), ordered=True)


def test_reloaded_shard_replaces_its_earlier_rows(spark):
    import datetime as dt

    from courselens.sources.tables import SCHEMAS

    t = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame(
        [(1, 10, t, t, "views-0001.csv"), (2, 10, None, t, "views-0001.csv"), (3, 11, t, t, "views-0002.csv")],
        SCHEMAS["chapter_views"],
    )
    corrected = spark.createDataFrame([(4, 12, t, t, "views-0001.csv")], SCHEMAS["chapter_views"])
    table = tempfile.mkdtemp(prefix="views-table-")
    V.stage_load(first, table)
    V.stage_load(corrected, table)
    users = sorted(r.user_id for r in V.publish_views(spark, table).collect())
    assert users == [3, 4]
    assert V.quarantined_rows(spark, table).count() == 0


def test_incomplete_load_is_ignored(spark):
    import datetime as dt
    import os

    from courselens.sources.tables import SCHEMAS

    t = dt.datetime(2026, 1, 1)
    good = spark.createDataFrame([(1, 10, t, t, "views-0001.csv")], SCHEMAS["chapter_views"])
    table = tempfile.mkdtemp(prefix="views-table-")
    V.stage_load(good, table)
    # A later load that wrote its rows but stopped before recording its shard list.
    stray = spark.createDataFrame([(9, 99, t, t, "views-0001.csv")], SCHEMAS["chapter_views"])
    V.accepted_views(stray).write.parquet(os.path.join(table, "staged", "load=99999999999999999999-x"))
    assert [r.user_id for r in V.publish_views(spark, table).collect()] == [1]


def test_csv_exports_round_trip(spark):
    import os

    from courselens.plans import exams as X
    from courselens.sources.files import read_all_text_csv, read_csv_inferred, write_text_lines

    path = data_dir("sf0.001")
    exams = spark.read.parquet(f"{path}/exam_results.parquet")
    folder = tempfile.mkdtemp(prefix="csv-")
    exams.toPandas().to_csv(os.path.join(folder, "exams.csv"), index=False)
    as_text = read_all_text_csv(spark, os.path.join(folder, "exams.csv"), X.EXAM_COLUMNS)
    # The export's empty fields read back as NULL, as they were written.
    want = exams.withColumn("student_id", F.col("student_id").cast("string")).na.replace("", None)
    assert as_text.exceptAll(want).count() == 0 and want.exceptAll(as_text).count() == 0
    inferred = read_csv_inferred(spark, os.path.join(folder, "exams.csv"))
    assert dict(inferred.dtypes)["student_id"] in ("int", "bigint") and inferred.count() == exams.count()
    out = os.path.join(tempfile.mkdtemp(prefix="text-"), "lines")
    write_text_lines(exams.select("subject"), out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r.subject for r in exams.collect())


def _files(folder: str) -> dict[str, float]:
    found = (os.path.join(d, name) for d, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    return {path: os.path.getmtime(path) for path in found}


def test_a_load_touches_only_its_own_days(spark):
    import datetime as dt

    from courselens.sources.tables import SCHEMAS

    def view(user, day, shard, late=0):
        return (user, 10, dt.datetime(2026, 1, day, 9), dt.datetime(2026, 1, day, 10 + late), shard)

    def load(*rows):
        return sorted((r.user_id, r.viewed_at.day, r.received_at.hour, r.shard) for r in V.load_and_publish(
            spark.createDataFrame(list(rows), SCHEMAS["chapter_views"]), table).collect())

    table = tempfile.mkdtemp(prefix="views-table-")
    load(view(1, 1, "a"), view(1, 2, "a", 1), view(1, 3, "a"))
    before = _files(os.path.join(table, "views"))
    # An earlier copy of the second day's view, from another shard.
    assert load(view(1, 2, "b"), view(2, 2, "b")) == [(1, 1, 10, "a"), (1, 2, 10, "b"), (1, 3, 10, "a"), (2, 2, 10, "b")]
    after = _files(os.path.join(table, "views"))
    assert before.items() <= after.items()
    assert {path.split("/day=")[1][:10] for path in after.keys() - before.keys()} == {"2026-01-02"}
    # Publishing again writes nothing; reloading a shard changes no row.
    V.publish_views(spark, table)
    assert _files(os.path.join(table, "views")) == after
    assert len(load(view(1, 2, "b"), view(2, 2, "b"))) == 4
    # A corrected shard takes back its rows on days that it no longer has, and other shards' rows show again.
    assert load(view(3, 4, "b")) == [(1, 1, 10, "a"), (1, 2, 11, "a"), (1, 3, 10, "a"), (3, 4, 10, "b")]
    assert load((3, None, None, dt.datetime(2026, 1, 9), "b")) == [(1, 1, 10, "a"), (1, 2, 11, "a"), (1, 3, 10, "a")]


def test_publication_that_stopped_is_run_again(spark):
    path = odd_dir()
    views = spark.read.parquet(f"{path}/chapter_views.parquet")
    table = tempfile.mkdtemp(prefix="views-table-")
    V.stage_load(views, table)
    # Days written by a publication that stopped before it listed them.
    views.limit(5).write.parquet(os.path.join(table, "views", "version=99999999999999999999-x", "day=2026-01-01"))
    assert V.views_table(spark, table).count() == 0
    assert_same_rows(rows_of(V.publish_views(spark, table)), sql_rows(path, V.LOAD_CHAPTER_VIEWS_SQL))


def test_lines_are_numbered_across_the_splits_of_a_file(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    contents = {
        "long.txt": "".join(f"line {i} {'x' * (i % 50)}\r\n" * (i % 3) + "\n" for i in range(3_000)) + "last, without an end",
        "short.txt": "one\n\n",
        "wide.txt": "w" * 20_000 + "\nä\rß\n",
        "empty.txt": "",
    }
    for name, content in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
            handle.write(content)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_text_files(spark, folder)
        assert read.rdd.getNumPartitions() > 1
        got = sorted(map(tuple, read.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = []
    for name, content in contents.items():
        lines = content.removesuffix("\n").split("\n") if content else []
        want += [(name, i, line.removesuffix("\r")) for i, line in enumerate(lines, 1)]
    assert got == sorted(want)
