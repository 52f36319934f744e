-- uses: live_documents_under
SELECT folder_id, count(DISTINCT user_id) AS contributors
FROM folders
JOIN live_documents_under USING (folder_id)
JOIN revisions USING (document_id)
JOIN users USING (user_id)
GROUP BY folder_id
