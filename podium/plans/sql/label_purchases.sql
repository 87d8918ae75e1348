SELECT p.purchase_id,
       CASE WHEN p.delivered THEN 'Entregado' ELSE 'Pendiente' END AS status_label,
       coalesce(strftime(p.purchase_date, '%-d/%-m/%Y'), 'Sin fecha') AS date_label,
       '$' || CAST(CAST(coalesce(k.price, 0) AS DECIMAL(20,2)) AS VARCHAR) || ' MXN' AS price_label,
       CASE WHEN concat_ws(' ', nullif(c.first_name, ''), nullif(c.last_name, '')) = '' THEN 'Usuario'
            WHEN c.client_id IS NULL THEN 'Usuario'
            ELSE concat_ws(' ', nullif(c.first_name, ''), nullif(c.last_name, '')) END AS client_name
FROM purchase p
LEFT JOIN photo_package k ON k.package_id = p.package_id
LEFT JOIN client c ON c.client_id = p.client_id
