SELECT * EXCLUDE (reasons) REPLACE (substr(source_file, 5, 4) || '-Q' || substr(source_file, 11, 1) AS quarter)
FROM checked WHERE len(reasons) = 0
