SELECT period, week, sum(takings)::BIGINT AS takings FROM {{shared/period_docs}} GROUP BY period, week
