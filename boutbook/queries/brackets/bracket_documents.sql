SELECT match_id, bracket_order, document FROM match_documents
