-- uses: subnet_entries
SELECT * FROM subnet_entries WHERE usable
