SELECT project_id, cat_id, p.name AS project_name, c.name AS material_category,
       count(*) FILTER (days_of_cover <= 3) AS critical,
       count(*) FILTER (days_of_cover BETWEEN 4 AND 7) AS low,
       count(*) FILTER (days_of_cover BETWEEN 8 AND 14) AS adequate,
       count(*) FILTER (days_of_cover > 14 OR days_of_cover IS NULL) AS surplus
FROM {days_of_cover} JOIN projects p USING (project_id) JOIN material_categories c USING (cat_id)
GROUP BY ALL
