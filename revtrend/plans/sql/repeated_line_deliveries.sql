-- Feed line texts delivered more than once, blank lines skipped.
SELECT min(line_id) AS first_line_id, feed, count(*) AS copies, count(DISTINCT file_name) AS files
FROM feed_lines WHERE NOT regexp_matches(line, '^\s*$')
GROUP BY feed, line HAVING count(*) > 1
