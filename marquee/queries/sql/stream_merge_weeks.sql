SELECT * FROM {{merge_split_store}}
