"""Compare approximate aggregations with exact results."""

import math

import pytest

from marquee.queries import market, sql_for
from tests.builders import values
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    return f"{samples}/sf0.1" if request.param == "sample" else awkward_dir


def test_approx_distinct_cast_is_within_tolerance(spark, data_dir):
    _, rows = run_sql(
        f"""SELECT (period, genre), count(DISTINCT entry.actor_id) AS n
            FROM ({sql_for("shared/period_docs")}), unnest(genres) AS g(genre), unnest(full_cast) AS c(entry)
            GROUP BY period, genre HAVING n > 0""",
        data_dir,
    )
    exact = dict(rows)
    approx_rows = values(market.approx_distinct_cast(spark, data_dir))
    estimates = {(period, genre): n for period, genre, n in approx_rows}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[key] - n) <= max(0.05 * n, 2) for key, n in exact.items())


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, rows = run_sql(
        "SELECT coalesce(distributor, 'Inconnu'), list(takings ORDER BY takings) FROM week_docs GROUP BY 1",
        data_dir,
    )
    exact = dict(rows)
    estimates = values(market.approx_takings_quantiles(spark, data_dir))
    assert [distributor for distributor, *_ in estimates] == sorted(exact)
    for distributor, n, *quantile_values in estimates:
        assert n == len(exact[distributor])
        for quantile, value in zip((0.5, 0.9, 0.99), quantile_values, strict=True):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert value in exact[distributor][max(min_rank, 1) - 1 : max_rank]
