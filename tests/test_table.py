"""Tests for tables and append-only logs."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.support import day, create_df, collect_sorted_rows
from tickloom.operators import joins
from tickloom.operators.conform import MissingColumnsError
from tickloom.sources.journal import DatePartitionedLog, AppendLog
from tickloom.sources.table import WriteStats, Table, TableError
from tickloom.spec import DAY, MONTH, YEAR, TableSpec, columns

ROW_SCHEMA = "id int, date date, value double"
UNPARTITIONED_SPEC = TableSpec("prices", columns(ROW_SCHEMA), ("id", "date"))
YEAR_PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, split_by=YEAR)

OLD, NEW = day("2021-12-31"), day("2022-01-01")
DATES = [None, OLD, NEW, day("2022-02-01"), day("2022-12-31")]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/nested/prices", YEAR_PARTITIONED_SPEC)
    table.upsert(
        create_df(
            spark,
            ROW_SCHEMA,
            [(1, OLD, 1.0), (1, NEW, 2.0), (2, NEW, 3.0), (None, None, 4.0)],
        )
    )
    return table


def values(df):
    return sorted(row.value for row in df.collect())


def get_input_paths(df):
    return [Path(unquote(urlparse(uri).path)) for uri in sorted(df.inputFiles())]


def test_missing_table_reads_as_empty_and_empty_upsert_does_not_create_it(
    spark, tmp_path
):
    table = Table(spark, f"{tmp_path}/absent", YEAR_PARTITIONED_SPEC)
    table.upsert(create_df(spark, ROW_SCHEMA, []))
    assert table.read().dtypes == [
        ("id", "int"),
        ("date", "date"),
        ("value", "double"),
        ("year", "int"),
    ]
    assert table.read().isEmpty()
    assert not (tmp_path / "absent").exists()


@pytest.mark.parametrize(
    "budget", [0, joins.BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_upsert_replaces_entire_row(spark, table, monkeypatch, budget):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    batch = create_df(
        spark, ROW_SCHEMA, [(2, NEW, None), (3, NEW, 5.0), (None, None, 6.0)]
    )
    expected = [
        (None, None, 6.0),
        (1, OLD, 1.0),
        (1, NEW, 2.0),
        (2, NEW, None),
        (3, NEW, 5.0),
    ]
    for _ in range(2):
        table.upsert(batch)
        assert collect_sorted_rows(table.read().drop("year")) == expected


def test_shuffle_upsert_preserves_other_dates_in_partition(spark, table, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    table.upsert(create_df(spark, ROW_SCHEMA, [(1, day("2022-06-01"), 5.0)]))
    table.upsert(create_df(spark, ROW_SCHEMA, [(1, NEW, 6.0)]))
    assert values(table.read()) == [1.0, 3.0, 4.0, 5.0, 6.0]


def test_upsert_preserves_snappy_files_in_unaffected_partitions(spark, table):
    mtimes = {
        path: path.stat().st_mtime_ns for path in get_input_paths(table.read(year=2021))
    }
    table.upsert(create_df(spark, ROW_SCHEMA, [(2, NEW, 9.0)]))
    assert {
        path: path.stat().st_mtime_ns for path in get_input_paths(table.read(year=2021))
    } == mtimes
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in mtimes
    } == {"SNAPPY"}
    assert [Path(folder).name for folder in table.unused_folders()] == ["year=2022"]


def test_upsert_rewrites_only_affected_month(spark, tmp_path):
    table = Table(spark, str(tmp_path), YEAR_PARTITIONED_SPEC)
    rows = [
        (1, day(f"2022-{month:02}-{day_num}"), 1.0)
        for month in range(1, 13)
        for day_num in (10, 20)
    ]
    table.replace(create_df(spark, ROW_SCHEMA, rows))
    for index in (4, 23, 5):
        files_before, rows[index] = set(get_input_paths(table.read())), (
            1,
            rows[index][1],
            2.0,
        )
        table.upsert(create_df(spark, ROW_SCHEMA, [rows[index]]))
        new_files = set(get_input_paths(table.read())) - files_before
        assert sum(pq.read_metadata(path).num_rows for path in new_files) == 2
        assert collect_sorted_rows(table.read().drop("year")) == rows
    assert values(table.read(day("2022-02-15"), day("2022-03-15"))) == [1.0, 2.0]
    assert (
        set(get_input_paths(table.read(day("2022-03-01"), day("2022-03-31"))))
        == new_files
    )
    assert len(table.unused_folders()) == 1

    with pytest.raises(TableError, match="changed after they were measured"):
        table.upsert(
            create_df(spark, ROW_SCHEMA, rows[:3]),
            footprint=WriteStats.of_days(YEAR_PARTITIONED_SPEC, [NEW]),
        )
    table.replace(create_df(spark, ROW_SCHEMA, rows[:1]), keep_other_splits=True)
    assert values(table.read()) == [1.0]


def test_date_range_read_prunes_year_partitions(table):
    assert values(table.read(start=NEW)) == values(table.read(year=2022)) == [2.0, 3.0]
    assert values(table.read(end=OLD)) == [1.0]
    assert values(table.read(OLD, NEW)) == [1.0, 2.0, 3.0]
    assert {path.parent.name for path in get_input_paths(table.read(start=NEW))} == {
        "year=2022"
    }
    assert table.years() == [2021, 2022]


@pytest.mark.parametrize(
    ("period", "folder"), [(MONTH, "by_month=2022-01"), (DAY, "by_day=2022-01-01")]
)
def test_partitions_by_month_or_day(spark, tmp_path, period, folder):
    table = Table(spark, str(tmp_path), replace(UNPARTITIONED_SPEC, split_by=period))
    table.upsert(
        create_df(
            spark,
            ROW_SCHEMA,
            [(1, OLD, 1.0), (1, NEW, 2.0), (1, day("2022-02-01"), 3.0), (1, None, 4.0)],
        )
    )
    table.upsert(create_df(spark, ROW_SCHEMA, [(2, NEW, 5.0)]))
    assert [Path(unused).name for unused in table.unused_folders()] == [folder]
    assert {
        path.parent.name for path in get_input_paths(table.read(NEW, day("2022-01-31")))
    } == {folder}
    assert values(table.read()) == [1.0, 2.0, 3.0, 4.0, 5.0]
    assert table.years() == [2021, 2022]


def test_upsert_handles_three_digit_year(spark, table):
    for row_id in (1, 2):
        table.upsert(create_df(spark, ROW_SCHEMA, [(row_id, day("0202-01-01"), 9.0)]))
    assert [
        (row[0], row[3])
        for row in collect_sorted_rows(table.read(end=day("1999-12-31")))
    ] == [(1, 202), (2, 202)]


def test_upsert_rejects_partitions_missing_from_write_stats(spark, table):
    with pytest.raises(TableError, match="changed after they were measured"):
        table.upsert(
            create_df(spark, ROW_SCHEMA, [(9, OLD, 9.0)]),
            footprint=WriteStats.of_days(YEAR_PARTITIONED_SPEC, [NEW]),
        )
    assert values(table.read()) == [1.0, 2.0, 3.0, 4.0]


def test_supports_arbitrary_string_partition_values(spark, tmp_path):
    schema = "exchange string, id int, value double"
    table = Table(
        spark,
        str(tmp_path),
        TableSpec("bars", columns(schema), ("exchange", "id"), split_by="exchange"),
    )
    names = [
        None,
        "",
        "007",
        "OFF BOARD/2",
        "a=b%20*",
        "Börse",
        "__HIVE_DEFAULT_PARTITION__",
        "NULL",
        "x" * 300,
    ]
    table.upsert(
        create_df(
            spark, schema, [(name, row_id, 0.0) for name in names for row_id in (1, 2)]
        )
    )
    table.upsert(create_df(spark, schema, [(name, 2, 1.0) for name in names[1:]]))
    expected = {
        (name, row_id, float(row_id == 2 and name is not None))
        for name in names
        for row_id in (1, 2)
    }
    assert set(collect_sorted_rows(table.read())) == expected
    assert table.read().count() == len(expected)
    assert len({path.parent.name for path in get_input_paths(table.read())}) == len(
        names
    )


def test_failed_upsert_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    with pytest.raises(MissingColumnsError, match="value"):
        table.upsert(create_df(spark, "id int, date date", [(1, NEW)]))
    with pytest.raises(PySparkException, match="doesn't convert"):
        table.upsert(
            create_df(
                spark, "id int, date date, value string", [(1, NEW, "junk")]
            ).repartition(2)
        )
    assert collect_sorted_rows(table.read()) == rows_before


def test_uncommitted_write_is_not_visible(spark, table):
    def interrupt_commit(staged):
        assert 9.0 in values(staged)
        raise KeyboardInterrupt

    for target in (
        table,
        Table(spark, table.folder.path + "_new", YEAR_PARTITIONED_SPEC),
    ):
        rows_before = collect_sorted_rows(target.read())
        with pytest.raises(KeyboardInterrupt):
            target.upsert(
                create_df(spark, ROW_SCHEMA, [(9, NEW, 9.0)]),
                before_commit=interrupt_commit,
            )
        assert collect_sorted_rows(target.read()) == rows_before
        assert len(target.unused_folders()) == 1
        target.upsert(create_df(spark, ROW_SCHEMA, [(8, NEW, 8.0)]))
        assert collect_sorted_rows(target.read()) == [*rows_before, (8, NEW, 8.0, 2022)]


def test_upsert_fails_on_concurrent_commit(spark, table):
    def commit_concurrent_write(_):
        table.upsert(create_df(spark, ROW_SCHEMA, [(8, NEW, 8.0)]))

    with pytest.raises(TableError, match="another job"):
        table.upsert(
            create_df(spark, ROW_SCHEMA, [(9, NEW, 9.0)]),
            before_commit=commit_concurrent_write,
        )
    assert values(table.read()) == [1.0, 2.0, 3.0, 4.0, 8.0]


def test_previous_snapshots_remain_readable(spark, table):
    snapshot = table.read()
    table.replace(create_df(spark, ROW_SCHEMA, [(7, NEW, 7.0)]))
    assert values(table.read()) == [7.0]
    assert values(snapshot) == values(table.read(commit=1)) == [1.0, 2.0, 3.0, 4.0]
    assert table.commits() == [0, 1, 2]
    assert len(table.unused_folders()) == 1
    assert table.unused_folders(keep_commits=2) == []


def test_read_raises_on_corrupt_file_or_missing_commit_log(spark, table, tmp_path):
    # Simulate a corrupt data file.
    get_input_paths(table.read())[0].write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()
    create_df(spark, ROW_SCHEMA, [(1, NEW, 1.0)]).write.parquet(f"{tmp_path}/foreign")
    shutil.copytree(
        table.folder.path,
        tmp_path / "partial",
        ignore=shutil.ignore_patterns("_commits"),
    )
    for name in ("foreign", "partial"):
        with pytest.raises(TableError, match="no commit"):
            Table(spark, f"{tmp_path}/{name}", YEAR_PARTITIONED_SPEC).read()


def test_direct_parquet_read_fails_instead_of_mixing_snapshots(spark, table):
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.folder.path)


def test_schema_evolution_allows_new_columns_but_rejects_key_changes(spark, table):
    evolved_spec = replace(
        YEAR_PARTITIONED_SPEC,
        schema=columns(f"{ROW_SCHEMA}, note string"),
        version="1.1.0",
    )
    assert collect_sorted_rows(
        Table(spark, table.folder.path, evolved_spec).read(year=2021)
    ) == [(1, OLD, 1.0, None, 2021)]
    with pytest.raises(TableError, match="doesn't fit"):
        Table(
            spark, table.folder.path, replace(YEAR_PARTITIONED_SPEC, key=("date",))
        ).read()


def test_open_loads_stored_spec(spark, table, tmp_path):
    assert Table.open(spark, table.folder.path).spec == YEAR_PARTITIONED_SPEC
    with pytest.raises(TableError, match="no table"):
        Table.open(spark, str(tmp_path))


def test_preview_classifies_changes_without_committing(spark, table):
    batch = create_df(
        spark,
        ROW_SCHEMA,
        [(1, NEW, 2.0), (2, NEW, None), (3, NEW, None), (None, None, 4.0)],
    )
    assert [row[-1] for row in collect_sorted_rows(table.preview(batch))] == [
        "unchanged",
        "unchanged",
        "update",
        "insert",
    ]
    assert table.commits() == [0, 1]


@pytest.mark.parametrize(
    "budget", [0, joins.BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_versioned_upsert_ignores_stale_rows(spark, tmp_path, monkeypatch, budget):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    schema = "id int, seq int"
    table = Table(
        spark,
        str(tmp_path),
        TableSpec("live", columns(schema), ("id",), versioned_by=("seq",)),
    )
    table.upsert(create_df(spark, schema, [(None, 5), (1, 5), (2, 5)]))
    table.upsert(create_df(spark, schema, [(None, 4), (1, 6), (3, 1)]))
    assert collect_sorted_rows(table.read()) == [(None, 5), (1, 6), (2, 5), (3, 1)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    spec=st.sampled_from([UNPARTITIONED_SPEC, YEAR_PARTITIONED_SPEC]),
    batches=st.lists(
        st.lists(
            st.tuples(*map(st.sampled_from, ([None, 1, 2], DATES, [None, 1.0, 2.0]))),
            min_size=3,
        ),
        min_size=2,
        max_size=3,
    ),
)
def test_upserts_match_dict_reference_model(spark, tmp_path_factory, spec, batches):
    table = Table(spark, str(tmp_path_factory.mktemp("table")), spec)
    model = {}
    for batch in batches:
        table.upsert(
            create_df(
                spark,
                f"{ROW_SCHEMA}, seq int",
                [(*row, seq) for seq, row in enumerate(batch)],
            ),
            ["seq"],
        )
        model |= {row[:2]: row for row in batch}
    stored_rows = collect_sorted_rows(table.read().select(*spec.columns))
    assert len(stored_rows) == len(model)
    assert set(stored_rows) == set(model.values())


def test_append_log_preserves_existing_files_and_ignores_failed_appends(
    spark, tmp_path
):
    log = AppendLog(spark, f"{tmp_path}/log", columns("number int"))
    assert log.read().isEmpty()
    log.append(create_df(spark, "number int", [(1,)]))
    initial_files = set(log.read().inputFiles())
    with pytest.raises(PySparkException, match="doesn't convert"):
        log.append(
            create_df(spark, "number string", [("2",), ("junk",)]).repartition(2)
        )
    log.append(create_df(spark, "number int", [(1,)]))
    assert collect_sorted_rows(log.read()) == [(1,), (1,)]
    assert initial_files < set(log.read().inputFiles())


def test_date_partitioned_log_reads_only_files_for_requested_dates(spark, tmp_path):
    log = DatePartitionedLog(spark, str(tmp_path), columns(ROW_SCHEMA), "date")
    later_date = day("2022-01-05")
    assert set(
        log.append(
            create_df(spark, ROW_SCHEMA, [(1, OLD, 1.0), (1, NEW, 2.0), (1, None, 3.0)])
        )
    ) == {OLD, NEW, None}
    assert log.append(create_df(spark, ROW_SCHEMA, [(1, later_date, 4.0)])) == [
        later_date
    ]
    assert log.append(create_df(spark, ROW_SCHEMA, [])) == []
    for dates, expected in (
        ([later_date], [4.0]),
        ([NEW, None], [2.0, 3.0]),
        ([day("2022-01-03")], []),
    ):
        assert values(log.read(dates)) == expected
        assert len(log.read(dates).inputFiles()) == len(expected)
