"""DuckDB SQL equivalent of :mod:`propensa.jobs.refresh`."""

from propensa.plans.common_sql import FLAG_LIST, NEXT_FLAGS
from propensa.plans.features_sql import CLIENT_FEATURE_TABLE

# Point-in-time features for one cutoff, excluding clients that appear only in later target rows.
_AS_OF_SQL_TEMPLATE = """(
    WITH target_train AS (FROM main.target_train WHERE mon <= '{day}'),
    target_test AS (FROM main.target_test WHERE mon <= '{day}')
    SELECT * EXCLUDE ({flags}) FROM ({features}) WHERE cutoff = '{day}'
)"""

_MONTHLY_SNAPSHOTS_SQL = " UNION ALL ".join(
    _AS_OF_SQL_TEMPLATE.format(
        day=cutoff, flags=FLAG_LIST, features=CLIENT_FEATURE_TABLE
    )
    for cutoff in ("2022-10-31", "2022-11-30", "2022-12-31")
)

MONTHLY_FEATURE_REFRESH = f"""
FROM ({_MONTHLY_SNAPSHOTS_SQL})
LEFT JOIN (FROM {NEXT_FLAGS} WHERE cutoff < '2022-12-31') USING (population, client_id, cutoff)
"""
