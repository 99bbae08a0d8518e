-- The price category of each of the seven price clusters.
SELECT tier, unnest(titles) AS cluster_title
FROM (
    VALUES
        ('econom', ['Эконом', 'Эконом+']),
        ('standart', ['Стандарт', 'Стандарт+']),
        ('vip', ['VIP', 'VIP+', 'Супер VIP'])
) AS known (tier, titles)
