-- The loaded store takes the name week_docs here.
WITH weeks AS (FROM main.week_docs), week_docs AS {{shared/described_weeks}}
FROM {{shared/logged_hits}}
