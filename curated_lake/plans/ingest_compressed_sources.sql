-- Title lines as read back from compressed text: empty fields read as null.
SELECT NULLIF(tconst, '') AS tconst, NULLIF(titleType, '') AS titleType, NULLIF(primaryTitle, '') AS primaryTitle, NULLIF(originalTitle, '') AS originalTitle, NULLIF(isAdult, '') AS isAdult, NULLIF(startYear, '') AS startYear, NULLIF(endYear, '') AS endYear, NULLIF(runtimeMinutes, '') AS runtimeMinutes, NULLIF(genres, '') AS genres FROM title_basics
