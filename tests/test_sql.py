"""Jobs against their SQL statements, run in DuckDB over the same tables."""

import math

import duckdb
import pytest

from eventide.jobs import files, text


def duck(folder, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def canon(rows):
    return sorted(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)


@pytest.mark.parametrize("name", ["odd", "small"])
def test_jobs_equal_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    got = files.file_readings(spark, folder).collect()
    assert canon(got) == canon(duck(folder, files.FILE_READINGS_SQL, ["sensor_files"]))
    got = files.replay_lines(spark, folder).collect()
    assert canon(got) == canon(duck(folder, files.REPLAY_LINES_SQL, ["sensor_files"]))
    got = files.id_temp_pairs(spark, folder).collect()
    assert canon(got) == canon(duck(folder, files.ID_TEMP_PAIRS_SQL, ["sensor_files"]))
    got = files.tag_selections(spark, folder).collect()
    assert canon(got) == canon(duck(folder, files.TAG_SELECTIONS_SQL, ["sensor_files"]))
    got = files.tag_connect(spark, folder).collect()
    assert canon(got) == canon(duck(folder, files.TAG_CONNECT_SQL, ["sensor_files"]))
    got = text.integers(spark, folder).collect()
    assert canon(got) == canon(duck(folder, text.INTEGERS_SQL, ["integer_lines"]))
    got = text.word_totals(spark, folder).collect()
    assert canon(got) == canon(duck(folder, text.WORD_TOTALS_SQL, ["socket_lines"]))
