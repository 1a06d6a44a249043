"""Approximate answers stay within their stated error bounds against exact DuckDB answers."""

import os

from compare import duck_views
from wardflow.plans import audit


def _folder(root):
    return os.path.join(root, "sf0.01")


def test_approx_distinct_users_within_five_percent(spark, data_root):
    folder = _folder(data_root)
    got = audit.approx_audit_distinct_users_job(spark, folder).toPandas()
    exact = duck_views(folder).execute(
        "SELECT strftime(event_date, '%Y-%m-%d') AS day, service_name, count(DISTINCT user_identity.email) AS n "
        "FROM audit_events GROUP BY ALL").df()
    got["day"] = got["event_date"].astype(str)
    joined = got.merge(exact, on=["day", "service_name"])
    assert len(joined) == len(exact) == len(got)
    err = (joined["approx_users"] - joined["n"]).abs()
    assert (err <= 0.05 * joined["n"]).all()
    assert (joined.loc[joined["n"] == 0, "approx_users"] == 0).all()
