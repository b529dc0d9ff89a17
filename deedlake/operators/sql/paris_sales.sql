SELECT *
FROM (${sales})
WHERE ${has_paris_code} AND code_departement = (${analysed_department})
