SELECT 'code' AS code_kind, upper(code) AS code, upper(name) AS name FROM countries
UNION ALL SELECT 'code3', upper(code3), upper(name) FROM countries
UNION ALL SELECT 'numcode', numcode::VARCHAR, upper(name) FROM countries
UNION ALL SELECT 'phonecode', phonecode::VARCHAR, upper(name) FROM countries
