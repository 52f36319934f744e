-- uses: correction_statuses
SELECT * FROM vault_documents SEMI JOIN correction_statuses USING (status_id)
