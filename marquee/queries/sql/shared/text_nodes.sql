-- The text nodes of the markup in `part`.
list_transform(regexp_extract_all(part, '>([^<]+)', 1), lambda text: {{shared/decoded}})
