-- uses: sheet_fetches
WITH accepted AS (
    SELECT sheet, fetched_on, replace(sheet, '_access', '') AS side,
           lag(fetched_on) OVER (PARTITION BY sheet ORDER BY fetched_on) AS fetch_before
    FROM sheet_fetches
    WHERE outcome = 'loaded' AND sheet IN ('buyer_access', 'seller_access')),
     headings AS (
    SELECT sheet, fetched_on, generate_subscripts(cells, 1) AS place,
           regexp_replace(replace(lower(regexp_replace(unnest(cells), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', ''),
                          '[^a-z0-9_]', '_', 'g') AS heading
    FROM sheet_rows WHERE row_no = 1),
     places AS (
    SELECT sheet, fetched_on, min(place) FILTER (heading = if(sheet = 'buyer_access', 'bapid', 'bppid')) AS id_place,
           min(place) FILTER (heading IN ('email_address', 'emailaddress')) AS email_place
    FROM headings GROUP BY sheet, fetched_on),
     listed AS (
    SELECT DISTINCT side, fetched_on, fetch_before, cells[id_place] AS participant,
           lower(trim(cells[email_place], ' ')) AS email
    FROM sheet_rows JOIN accepted USING (sheet, fetched_on) JOIN places USING (sheet, fetched_on)
    WHERE row_no != 1 AND participant != '' AND email != ''),
     begun AS (
    SELECT l.side, l.participant, l.email, l.fetched_on AS granted_on
    FROM listed l ANTI JOIN listed b
      ON b.side = l.side AND b.participant = l.participant AND b.email = l.email AND b.fetched_on = l.fetch_before),
     periods AS (
    SELECT b.*, min(a.fetched_on) FILTER (a.fetched_on > b.granted_on AND l.email IS NULL) AS revoked_on
    FROM begun b JOIN accepted a ON a.side = b.side
    LEFT JOIN listed l
      ON l.side = b.side AND l.participant = b.participant AND l.email = b.email AND l.fetched_on = a.fetched_on
    GROUP BY b.side, b.participant, b.email, b.granted_on)
SELECT *, (SELECT count(*) FROM order_level
           WHERE if(side = 'buyer', buyer_np, seller_np) = participant
             AND coalesce(modified_date < revoked_on, true)) AS exposed_rows
FROM periods
