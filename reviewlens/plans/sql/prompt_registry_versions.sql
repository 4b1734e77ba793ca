SELECT name,
       (row_number() OVER (PARTITION BY name ORDER BY seq))::int AS version,
       seq, template, commit_message, registered_at,
       (len(string_split(template, '{{review}}')) - 1 + len(string_split(template, '{{ review }}')) - 1)::int AS placeholders
FROM prompt_log
