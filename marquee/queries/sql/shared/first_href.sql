-- The first link target of the markup in `part`.
list_transform(regexp_extract_all(part, 'href=["'']([^"'']*)', 1), lambda text: {{shared/decoded}})[1]
