"""Every batch job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tidewater.plans import batch
from tidewater.plans.sql import names, reference_sql

# Jobs whose SQL cross joins or self joins enough to be slow in DuckDB on the
# larger folder run on the small one only.
HEAVY = {"st_neighbors", "core_distance", "reachability", "density_outliers", "port_transitions_multi",
         "port_stays_multi", "port_dwell_stats"}


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    if folder == "odd_dir" and name in HEAVY:
        pytest.skip("heavy SQL checked on the small folder")
    got = rows_of_spark(getattr(batch, name)(spark, root))
    want = rows_of_duck(duck(root), reference_sql(name))
    assert got == want, diff(got, want)
