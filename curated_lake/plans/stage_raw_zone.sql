-- Raw tables with their lower-cased column names and row counts.
SELECT 'basics_raw' AS table_name, ['tconst', 'titletype', 'primarytitle', 'originaltitle', 'isadult', 'startyear', 'endyear', 'runtimeminutes', 'genres'] AS column_names, CAST(count(*) AS BIGINT) AS rows FROM title_basics
UNION ALL SELECT 'ratings_raw', ['tconst', 'averagerating', 'numvotes'], count(*) FROM title_ratings
