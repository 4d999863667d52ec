-- Severity of every stored line, first matching rule wins.
SELECT seq, job_id,
       CASE
           WHEN line IS NULL OR line = '' THEN NULL
           WHEN regexp_matches(line, '(?i)\[(ERROR|CRITICAL|FATAL)\]') THEN 'error'
           WHEN regexp_matches(line, '(?i)\[(WARN|WARNING)\]') THEN 'warn'
           WHEN regexp_matches(line, '^Traceback \(most recent call last\):') THEN 'error'
           WHEN regexp_matches(line, '^[A-Z][A-Za-z0-9_]*(?:Error|Exception):') THEN 'error'
           WHEN regexp_matches(line, '^[A-Z][A-Za-z0-9_]*Warning:') THEN 'warn'
           WHEN regexp_matches(line, '^[\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]*(ERROR|CRITICAL|FATAL)([\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]|:)') THEN 'error'
           WHEN regexp_matches(line, '^[\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]*(WARN|WARNING)([\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]|:)') THEN 'warn'
       END AS severity
FROM log_events
WHERE NOT eos
