-- Per `run_id` of the counted `books`, the best edition by first name and then by surname.
SELECT *
FROM (SELECT * FROM ${screened_books}
      QUALIFY row_number() OVER (PARTITION BY run_id, shortened_title, first_name ORDER BY mentions DESC, query) = 1)
QUALIFY row_number() OVER (PARTITION BY run_id, shortened_title, surname_key ORDER BY mentions DESC, query) = 1
