WITH grid AS (
  SELECT property_id, certificate_type
  FROM (SELECT DISTINCT property_id FROM property_details WHERE property_id IS NOT NULL),
    (VALUES ('GAS_SAFETY'), ('EICR'), ('FIRE_RISK'), ('EPC'), ('LEGIONELLA'), ('ASBESTOS')) AS t(certificate_type)
),
held AS (
  SELECT property_id, trim(certificate_type, ' ') AS certificate_type, expiry_date
  FROM compliance_records WHERE coalesce(trim(outcome, ' '), '') <> 'FAIL'
)
SELECT g.property_id, g.certificate_type,
  CASE WHEN count(h.property_id) = 0 THEN 'MISSING'
    WHEN bool_or(h.property_id IS NOT NULL AND (expiry_date IS NULL OR expiry_date > DATE '2025-02-05')) THEN 'VALID'
    WHEN bool_or(expiry_date >= DATE '2025-01-06') THEN 'EXPIRING_SOON' ELSE 'EXPIRED' END AS coverage,
  max(expiry_date) AS latest_expiry_date
FROM grid g LEFT JOIN held h ON g.property_id = h.property_id AND g.certificate_type = h.certificate_type
GROUP BY g.property_id, g.certificate_type
