-- Every stock row with what can be read from it, and which of its values are unreadable.
WITH trimmed AS (
    SELECT nullif(trim(product_id, ' '), '') AS id, nullif(trim(read_at, ' '), '') AS stamp,
           nullif(trim(quantity, ' '), '') AS units
    FROM stock
)
SELECT if(id SIMILAR TO '\d{1,18}', try_cast(id AS BIGINT), NULL) AS product_id,
       if(units SIMILAR TO '-?\d{1,9}', try_cast(units AS INTEGER), NULL) AS quantity,
       if(stamp[1:10] SIMILAR TO '\d\d/\d\d/\d{4}' AND stamp[7:10] != '0000',
          try_strptime(stamp[1:10], '%m/%d/%Y')::DATE, NULL) AS date_sk,
       if(date_sk IS NOT NULL
              AND stamp SIMILAR TO '.{10} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [ap]\.m\.',
          try_strptime(replace(stamp, '.', ''), '%m/%d/%Y %I:%M:%S %p'), NULL) AS read_at,
       id IS NOT NULL AND product_id IS NULL AS bad_product_id,
       stamp IS NOT NULL AND date_sk IS NULL AS bad_read_at,
       units IS NOT NULL AND quantity IS NULL AS bad_quantity
FROM trimmed
