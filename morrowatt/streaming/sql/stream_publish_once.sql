-- The submission that counts for each issue.
-- uses: submissions
SELECT * EXCLUDE (wins) FROM submissions WHERE wins
