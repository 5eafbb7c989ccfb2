WITH repairs AS (
  SELECT DISTINCT nullif(trim(repair_ref, ' '), '') AS repair_ref, property_id, repair_date,
    nullif(trim(repair_type, ' '), '') AS repair_type, nullif(trim(trade, ' '), '') AS trade, contractor_id, cost,
    nullif(trim(priority, ' '), '') AS priority, nullif(trim(job_notes, ' '), '') AS job_notes
  FROM repair_history
),
placed AS (SELECT * FROM repairs WHERE property_id IS NOT NULL AND trade IS NOT NULL AND repair_date IS NOT NULL),
marked AS (
  SELECT contractor_id, EXISTS (
    SELECT 1 FROM (SELECT DISTINCT property_id, trade, repair_date FROM placed) l
    WHERE l.property_id = p.property_id AND l.trade = p.trade AND l.repair_date > p.repair_date AND l.repair_date <= p.repair_date + 28
  ) AS repeated
  FROM placed p
)
SELECT contractor_id, count(*) AS repairs, count(*) FILTER (WHERE repeated) AS repeated,
  count(*) FILTER (WHERE repeated) / count(*) AS repeat_rate
FROM marked GROUP BY contractor_id
