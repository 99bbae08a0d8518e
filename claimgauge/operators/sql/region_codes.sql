-- The codes of the four region groups.
SELECT *
FROM (
    VALUES (1, 'Москва и область'), (2, 'Санкт-Петербург и область'), (3, 'Регионы-миллионники'), (4, 'Регионы')
) AS known (code, group_title)
