SELECT * FROM operational_history WHERE landing_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
