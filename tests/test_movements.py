"""Revenue and product movements equal their reference SQL."""

import pytest

from churnhouse import jobs
from churnhouse.plans import movements_sql
from tests.compare import diff, duck


@pytest.mark.parametrize("name", ["recurring_revenue_bridge", "discontinued_product_successors"])
def test_movements_match_reference_sql(spark, sf001, name):
    con = duck(sf001)
    expected = con.execute(getattr(movements_sql, f"{name.upper()}_SQL")).fetchall()
    found = getattr(jobs, name)(spark, sf001)
    assert found.columns == [column[0] for column in con.description]
    assert expected
    problems = diff(found.collect(), expected)
    assert not problems, problems
