import pytest

from rastergrid.plans import queries as Q
from rastergrid.plans import reference_sql

from .compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    con = duck(root)
    assert_same(getattr(Q, name)(spark, root), con, reference_sql.load(name))
