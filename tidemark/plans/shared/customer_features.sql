-- The nineteen features: numeric ones first, each kind in column order.
SELECT feature, feature_no, if(feature_no <= 4, 'numeric', 'categorical') AS kind
FROM unnest([
    'senior_citizen', 'tenure', 'monthly_charges', 'total_charges',
    'gender', 'partner', 'dependents', 'phone_service', 'multiple_lines', 'internet_service',
    'online_security', 'online_backup', 'device_protection', 'tech_support', 'streaming_tv',
    'streaming_movies', 'contract', 'paperless_billing', 'payment_method'
]) WITH ORDINALITY AS listed (feature, feature_no)
