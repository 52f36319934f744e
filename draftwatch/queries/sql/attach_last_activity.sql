-- uses: last_activity
SELECT vault_documents.*, last_ts FROM vault_documents JOIN last_activity USING (document_id)
