-- The calendar dimension.
WITH days AS (
    SELECT unnest(generate_series(make_date(year(min(d)), 1, 1), make_date(year(max(d)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS date_sk
    FROM (SELECT billed_at::DATE AS d FROM unify_billing_lines
          UNION ALL
          SELECT date_sk FROM accepted_readings)
    WHERE d != DATE '1900-01-01'
)
SELECT date_sk, day(date_sk)::TINYINT AS day, month(date_sk)::TINYINT AS month,
       quarter(date_sk)::TINYINT AS quarter, if(month(date_sk) <= 6, 1, 2)::TINYINT AS semester,
       year(date_sk)::SMALLINT AS year,
       EXISTS (FROM holidays WHERE holiday_date::DATE = date_sk) AS is_holiday,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(date_sk)]
           AS day_name,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(date_sk)] AS month_name
FROM days
WHERE date_sk != DATE '1900-01-01'
UNION ALL
SELECT DATE '1900-01-01', 1::TINYINT, 1::TINYINT, NULL, NULL, 1900::SMALLINT, NULL,
       'Desconocido', 'Desconocido'
