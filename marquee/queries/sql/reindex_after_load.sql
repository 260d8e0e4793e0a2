-- The loaded store takes the name week_docs here.
WITH weeks AS {{shared/appended_weeks}}, week_docs AS {{shared/described_weeks}}
FROM {{shared/logged_hits}}
