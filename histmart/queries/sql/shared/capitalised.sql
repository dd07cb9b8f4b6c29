-- Adds the capitalised name to the rows of `named`.
SELECT *,
       array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN string_split(name, ' ')], ' '
       ) AS capitalised
FROM named
