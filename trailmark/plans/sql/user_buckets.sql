-- with: _funnel_events
SELECT user_id, age,
       CASE WHEN age > 17 AND age <= 24 THEN '18-24' WHEN age > 24 AND age <= 34 THEN '25-34' WHEN age > 34 AND age <= 44 THEN '35-44'
            WHEN age > 44 AND age <= 54 THEN '45-54' WHEN age > 54 AND age <= 64 THEN '55-64' WHEN age > 64 AND age <= 120 THEN '65+' END AS age_band,
       CASE WHEN age >= 0 AND age < 25 THEN '18-25' WHEN age >= 25 AND age < 35 THEN '26-35' WHEN age >= 35 AND age < 45 THEN '36-45' WHEN age >= 45 AND age < 100 THEN '45+' END AS age_band_alt,
       fraud_risk_score,
       CASE WHEN fraud_risk_score > -0.01 AND fraud_risk_score <= 0.2 THEN 'low' WHEN fraud_risk_score > 0.2 AND fraud_risk_score <= 0.5 THEN 'medium'
            WHEN fraud_risk_score > 0.5 AND fraud_risk_score <= 0.8 THEN 'high' WHEN fraud_risk_score > 0.8 AND fraud_risk_score <= 1.0 THEN 'very_high' END AS fraud_band
FROM kyc_users
