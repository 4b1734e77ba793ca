WITH v AS (
  SELECT name, (row_number() OVER (PARTITION BY name ORDER BY seq))::int AS version, template FROM prompt_log
),
a AS (
  SELECT name, alias, version FROM alias_log
  QUALIFY row_number() OVER (PARTITION BY name, alias ORDER BY seq DESC) = 1
)
SELECT a.name, a.alias, a.version, v.template, v.template IS NOT NULL AS valid
FROM a LEFT JOIN v ON a.name = v.name AND a.version = v.version
