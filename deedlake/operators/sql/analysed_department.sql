SELECT CASE WHEN bool_or(code_departement = '75') THEN '75' ELSE '92' END FROM mutations
