SELECT DISTINCT 'clean' AS stage, cancelled, dep_del15 FROM cleaned WHERE cancelled IS NOT NULL
UNION SELECT DISTINCT 'normalized', cancelled, dep_del15 FROM normalized WHERE cancelled IS NOT NULL
