-- needs: date_spine
WITH rec(md, name) AS (VALUES ('01-01','Año Nuevo'), ('02-05','Día de la Constitución'), ('03-21','Natalicio de Juárez'),
  ('04-30','Día del Niño'), ('05-01','Día del Trabajo'), ('05-10','Día de las Madres'), ('05-15','Día del Maestro'),
  ('09-15','Víspera de Independencia'), ('09-16','Día de Independencia'), ('10-31','Halloween'), ('11-01','Día de Muertos'),
  ('11-02','Día de Muertos'), ('11-20','Revolución Mexicana'), ('12-12','Virgen de Guadalupe'), ('12-24','Nochebuena'),
  ('12-25','Navidad'), ('12-31','Fin de Año')),
mondays(m) AS (VALUES (DATE '2021-03-29'), (DATE '2022-04-11'), (DATE '2023-04-03'), (DATE '2024-03-25')),
holy AS (SELECT CAST(m + INTERVAL (k) DAY AS DATE) AS d FROM mondays, range(5) r(k))
SELECT s.date, coalesce(CASE WHEN s.date IN (SELECT d FROM holy) THEN 'Semana Santa' END, rec.name, '') AS holiday
FROM date_spine s LEFT JOIN rec ON rec.md = strftime(s.date, '%m-%d')
