"""Compare samples and sketch-based estimates with exact results."""

import bisect
import datetime
import decimal
import json
from collections import Counter

import pytest

from clinlake.plans.common_sql import number
from clinlake.plans.ingestion import profile_raw_tables
from clinlake.plans.quality import measurement_quantiles_approx, profile_columns_approx
from clinlake.plans.reports import distinct_patients_approx
from clinlake.sources.inputs import CLINICAL_TABLES
from tests.support import connect_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the count in the last column to differ by 5% or 2. Zero counts must be exact."""
    estimated_counts, exact_counts = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert (
        len(estimated) == len(exact) and estimated_counts.keys() == exact_counts.keys()
    )
    assert all(
        abs(estimated_counts[key] - count) <= (max(2, 0.05 * count) if count else 0)
        for key, count in exact_counts.items()
    )


def test_distinct_patients(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT source_name, period, count(*), count(DISTINCT (source_name, patient_id))
           FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
                 FROM patient_evaluation WHERE date IS NOT NULL AND patient_id IS NOT NULL)
           GROUP BY GROUPING SETS ((source_name, period), (period))"""
    )
    assert_close_counts(
        distinct_patients_approx(spark, folder).collect(), exact.fetchall()
    )


def test_column_profiles(spark, folder):
    connection = connect_duckdb(folder)
    exact_sql = " UNION ALL ".join(
        f"SELECT source_name, '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}) "
        f"FROM {table} GROUP BY source_name"
        for table in CLINICAL_TABLES
        for column in connection.view(table).columns[1:]
    )
    assert_close_counts(
        profile_columns_approx(spark, folder).collect(),
        connection.sql(exact_sql).fetchall(),
    )


def test_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT source_name, measure, list(value ORDER BY value)
            FROM (SELECT source_name, unnest(['weight', 'height', 'bmi', 'hb']) AS measure,
                         unnest([weight::DOUBLE, height, bmi, {number("hb")}]) AS value
                  FROM (SELECT DISTINCT * FROM patient_evaluation))
            WHERE isfinite(value) GROUP BY GROUPING SETS ((source_name, measure), (measure))"""
    )
    groups = {(source, measure): values for source, measure, values in exact.fetchall()}
    for (
        source,
        measure,
        count,
        min_value,
        max_value,
        *quantiles,
    ) in measurement_quantiles_approx(spark, folder).collect():
        values = groups.pop((source, measure))
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect.bisect_left(values, estimate) + 1,
                bisect.bisect_right(values, estimate) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )
    assert not groups


def test_profile_samples_are_subsets_of_input_rows(spark, folder):
    def to_json_value(value):
        if isinstance(value, datetime.datetime):
            return value.isoformat(timespec="microseconds")
        if isinstance(value, float):
            return {"nan": "NaN", "inf": "Infinity"}.get(str(value), value)
        return {datetime.date: str, decimal.Decimal: float}.get(
            type(value), lambda x: x
        )(value)

    input_rows, columns = {}, {}
    for table in CLINICAL_TABLES:
        view = connect_duckdb(folder).view(table)
        columns[table] = view.columns[1:]
        for source, *values in view.fetchall():
            input_rows.setdefault((source, table), Counter())[
                tuple(zip(columns[table], map(to_json_value, values)))
            ] += 1
    for profile in profile_raw_tables(spark, folder).collect():
        rows = input_rows.pop((profile.source_name, profile.table_name))
        assert (profile.row_count, profile.column_names) == (
            rows.total(),
            columns[profile.table_name],
        )
        assert profile.sample_count == len(profile.sample_data) == min(10, rows.total())
        assert (
            Counter(tuple(json.loads(row).items()) for row in profile.sample_data)
            <= rows
        )
    assert not input_rows
