-- `html` without comments and scripts. The page queries match markup by regular expression, so
-- they hold for pages that close their elements and do not nest an element in one of its kind.
regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g')
