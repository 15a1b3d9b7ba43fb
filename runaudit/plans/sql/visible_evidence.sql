SELECT * EXCLUDE (is_check) FROM items WHERE source IS DISTINCT FROM 'llm'
