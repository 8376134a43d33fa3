SELECT risk_bucket, count(shipment_id) AS shipment_count,
       round_even(avg(delay_minutes) * 100, 0) / 100 AS avg_delay_mins,
       round_even(100.0::DOUBLE * sum(CASE WHEN is_delayed THEN 1 ELSE 0 END) / count(*) * 100, 0) / 100
           AS delayed_percentage
FROM risk_labels GROUP BY risk_bucket
