"""Every query with reference SQL returns the same bag of rows as the SQL."""

import pytest

from churnhouse import jobs
from churnhouse.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck, spark_type


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    con = duck(sf001)
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    expected_cols = [d[0] for d in con.description]
    df = getattr(jobs, name)(spark, sf001)
    assert df.columns == expected_cols
    duck_types = [row[1] for row in con.execute(f"DESCRIBE {REFERENCE_SQL[name]}").fetchall()]
    assert [spark_type(t) for t in duck_types] == [f.dataType.simpleString() for f in df.schema.fields]
    problems = diff(df.collect(), expected)
    assert not problems, problems
