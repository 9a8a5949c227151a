-- Every row of the stored vehicle table, unchanged.
SELECT * FROM registrations
