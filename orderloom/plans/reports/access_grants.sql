-- The distinct grants of both access lists.
-- uses: buyer_access_sheet_load, seller_access_sheet_load
SELECT * FROM (SELECT lower(trim(email_address, ' ')) AS email, 'buyer' AS side, bapid AS participant
               FROM buyer_access_sheet_load
               UNION
               SELECT lower(trim(email_address, ' ')), 'seller', bppid FROM seller_access_sheet_load)
WHERE email != '' AND participant != ''
