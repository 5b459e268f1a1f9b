SELECT *, count(*) AS copies FROM {silver_clean} GROUP BY ALL
