SELECT u.id, u.has_email, upper(u.phone_country) AS phone_country, u.is_fraudster, u.terms_version,
       u.created_date, upper(u.state) AS state, upper(u.country) AS country, u.birth_year,
       upper(u.kyc) AS kyc, u.failed_sign_in_attempts, n.name AS country_name
FROM users u
LEFT JOIN ${country_names} n ON n.code = upper(u.country)
