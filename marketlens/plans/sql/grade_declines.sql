SELECT DISTINCT run_id, question_id,
       CASE WHEN error IS NOT NULL THEN 'error'
            WHEN category = 'Out of Scope' AND declined_or_clarified THEN 'rightly_declined'
            WHEN category = 'Out of Scope' THEN 'wrongly_answered'
            ELSE 'wrongly_declined' END AS outcome,
       outcome = 'rightly_declined' AS passed
FROM agent_runs JOIN golden_questions USING (question_id)
WHERE category = 'Out of Scope' OR declined_or_clarified
