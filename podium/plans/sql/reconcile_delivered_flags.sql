SELECT p.purchase_id, count(*) AS photos
FROM purchase p JOIN delivered_photo d ON d.purchase_id = p.purchase_id
WHERE p.delivered IS NOT TRUE
GROUP BY p.purchase_id
