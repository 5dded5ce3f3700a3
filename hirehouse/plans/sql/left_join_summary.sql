-- Each assignment with the counts of its opening.
-- uses: opening_counts
SELECT * FROM person_in_charge LEFT JOIN opening_counts USING (opening_id)
