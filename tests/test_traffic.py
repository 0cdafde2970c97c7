import gzip
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallymill.jobs import traffic as jobs
from tallymill.operators import traffic
from tallymill.operators.segments import cluster_by_usage
from tallymill.queries import traffic as reports
from tallymill.queries.traffic_sql import VALID_LINES
from tallymill.sources.store import Transaction
from tests.odd_rows import make_log_line
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_dataset,
    connect_duckdb,
    get_query_plan,
    read_tree,
    stop,
    write_lines,
)

DAY_MILLIS = 86_400_000


def make_traffic_log_df(spark, lines, file_name="a.log"):
    return make_dataset(
        spark,
        "traffic_log",
        [(file_name, line_no, line) for line_no, line in enumerate(lines)],
    )


def read_report_files(report_dir):
    return [path.read_text() for path in sorted(report_dir.glob("part-*"))]


@pytest.mark.parametrize("single_file", [False, True])
def test_report_is_tab_separated_and_in_byte_order(
    spark, large_data_plans, tmp_path, single_file
):
    phones = ["😀", "～", "b", "B", "", "10", "9"]
    write_lines(
        tmp_path / "logs/a.log", [make_log_line(phone, 1, 2) for phone in phones]
    )
    (tmp_path / "logs/b.log.gz").write_bytes(
        gzip.compress((tmp_path / "logs/a.log").read_bytes())
    )

    assert (
        jobs.write_totals_report(
            spark,
            str(tmp_path / "logs"),
            str(tmp_path / "out"),
            single_file=single_file,
        )
        == 0
    )
    file_contents = read_report_files(tmp_path / "out")
    assert "".join(file_contents) == "".join(
        f"{phone}\t2\t4\t6\n" for phone in sorted(phones, key=str.encode)
    )
    assert (len(file_contents) == 1) == single_file


def test_invalid_lines_fail_in_strict_mode_and_are_counted_in_permissive_mode(
    spark, tmp_path
):
    log_dir = str(tmp_path / "logs")
    output_dir = str(tmp_path / "out")
    # The malformed lines are synthetic test data.
    write_lines(
        tmp_path / "logs/a.log",
        [make_log_line("1", 1, 2), "too\tshort", make_log_line("1", "x", 2)],
    )
    with pytest.raises(PySparkException, match=r"Invalid line \(short\) in .*a\.log"):
        jobs.write_totals_report(spark, log_dir, output_dir)

    assert jobs.write_totals_report(spark, log_dir, output_dir, strict=False) == 2
    assert_rows_equal(jobs.read_totals_report(spark, output_dir), [("1", 1, 2, 3)])
    with pytest.raises(FileExistsError):
        jobs.write_totals_report(spark, log_dir, output_dir, strict=False)


def test_totals_read_one_column_and_split_each_line_once(spark, odd_dir):
    plan = get_query_plan(reports.flow_sum_by_key(spark, odd_dir))
    assert "ReadSchema: struct<raw_line:string>" in plan
    assert plan.count("split(") == 1


def test_file_ingestion_is_idempotent(spark, store):
    first_batch_df = make_traffic_log_df(spark, [make_log_line("1", 1, 2), ""])
    jobs.ingest_lines(first_batch_df, store)
    jobs.ingest_lines(
        first_batch_df.union(make_traffic_log_df(spark, [" x "], "b.log")), store
    )
    assert_rows_equal(store.read(jobs.RECORDS), [("a.log", 0, "1", 1, 2, 3)])
    assert_rows_equal(
        store.read(jobs.QUARANTINE),
        [("a.log", 1, "short", ""), ("b.log", 0, "short", " x ")],
    )


def test_merge_reads_only_new_files_and_recovers_from_crash(
    store, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    duplicate_line = make_log_line("1", 1, 2)
    write_lines(
        landing_dir / "a [1] %20.log",
        [duplicate_line, duplicate_line, make_log_line("2", 5, 5)],
    )
    assert jobs.merge_new_logs(str(landing_dir), store) == 1

    write_lines(landing_dir / "a [1] %20.log", [make_log_line("never read", 1, 1)])
    write_lines(landing_dir / "b.log", [duplicate_line, make_log_line("1", 10, 20)])
    write_lines(landing_dir / "c.log", [make_log_line("1", 10, 20), "invalid"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Transaction, "commit", stop)
        jobs.merge_new_logs(str(landing_dir), store)
    assert jobs.merge_new_logs(str(landing_dir), store, files_per_commit=1) == 2
    assert jobs.merge_new_logs(str(landing_dir), store) == 0
    assert_rows_equal(
        store.read(jobs.TOTALS), [("1", 2, 11, 22, 33), ("2", 1, 5, 5, 10)]
    )


def test_rebuilding_one_day_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "usage")
    start_ms = 1714953600000
    jobs.write_daily_usage(
        make_traffic_log_df(
            spark,
            [
                make_log_line("1", 1, 1, start_ms - 1),
                make_log_line("1", 2, 2, start_ms),
            ],
        ),
        path,
    )
    other_day_files = read_tree(tmp_path / "usage/usage_day=2024-05-05")

    lines = [
        make_log_line("1", 9, 9, start_ms - 1),
        make_log_line("2", 3, 3, start_ms + DAY_MILLIS - 1),
    ]
    jobs.write_daily_usage(make_traffic_log_df(spark, lines), path, days=["2024-05-06"])
    assert_rows_equal(
        jobs.read_daily_usage(spark, path),
        [("1", "2024-05-05", 1, 1, 1, 2), ("2", "2024-05-06", 1, 3, 3, 6)],
    )
    assert read_tree(tmp_path / "usage/usage_day=2024-05-05") == other_day_files


def test_active_phone_estimates_are_within_five_percent(spark, data_dir):
    exact_counts_sql = f"""
        SELECT coalesce(log_file, ''), count(*), count(DISTINCT phone)
        FROM ({VALID_LINES}) GROUP BY ROLLUP (log_file)"""
    exact_counts = {
        name: counts
        for name, *counts in connect_duckdb(data_dir).sql(exact_counts_sql).fetchall()
    }
    estimates = reports.traffic_active_phones_approx(spark, data_dir).collect()
    assert sorted(row.log_file for row in estimates) == sorted(exact_counts)
    for row in estimates:
        line_count, phone_count = exact_counts[row.log_file]
        assert (row.scope, row.line_count) == (
            "file" if row.log_file else "all",
            line_count,
        )
        assert row.phone_count == pytest.approx(phone_count, rel=0.05)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    bucket = F.col("id") % 10_000
    phone = (
        F.when(bucket < 3000, "")
        .when(bucket < 3010, "borderline")
        .when(bucket < 3014, "light")
    )
    records_df = spark.range(total, numPartitions=3).select(
        phone.otherwise(F.col("id").cast("string")).alias("phone")
    )
    heavy_hitters = {
        row.phone: row for row in traffic.find_heavy_hitters(records_df).collect()
    }
    assert set(heavy_hitters) == {"", "borderline"}
    for key, line_count in (("", 120_000), ("borderline", 400)):
        assert heavy_hitters[key].total_lines == total
        assert abs(heavy_hitters[key].line_estimate - line_count) <= 0.0005 * total


def test_segments_use_nearest_centroid_and_explain_most_variance(spark, data_dir):
    levels_sql = f"""
        SELECT phone, ln(1 + greatest(0, avg(up))), ln(1 + greatest(0, avg(down)))
        FROM ({VALID_LINES}) GROUP BY phone"""
    segments_df = reports.traffic_usage_segments(spark, data_dir)
    assert_rows_equal(
        segments_df.select("phone", "up_level", "down_level"),
        connect_duckdb(data_dir).sql(levels_sql).fetchall(),
    )

    rows = segments_df.collect()
    points = [(row.up_level, row.down_level) for row in rows]
    centroids = {row.segment: (row.centre_up, row.centre_down) for row in rows}
    assert set(centroids) == {0, 1, 2, 3}
    distances = [
        math.dist(point, centroids[row.segment]) for point, row in zip(points, rows)
    ]
    assert distances == [
        min(math.dist(point, centroid) for centroid in centroids.values())
        for point in points
    ]
    mean = [sum(axis) / len(points) for axis in zip(*points)]
    assert sum(distance**2 for distance in distances) <= 0.4 * sum(
        math.dist(point, mean) ** 2 for point in points
    )


@pytest.mark.parametrize("sizes", [[], [5, 5], [5, 5, 900]])
def test_segment_count_is_capped_at_distinct_point_count(spark, sizes):
    records_df = traffic.parse_valid_records(
        make_traffic_log_df(
            spark, [make_log_line(str(i), size, size) for i, size in enumerate(sizes)]
        )
    )
    rows = cluster_by_usage(records_df).collect()
    assert len({row.segment for row in rows}) == len(set(sizes))
    assert all(row.centre_up == pytest.approx(row.up_level) for row in rows)
