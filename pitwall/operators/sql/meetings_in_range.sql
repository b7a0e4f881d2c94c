SELECT * FROM meeting_info WHERE "year" BETWEEN 2023 AND 2026
