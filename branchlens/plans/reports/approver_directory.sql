-- uses: clean_branches, usable_grants
SELECT
    branch_id, dealer_id, region_id, branch_code, branch_type, branch_name, parent_name, parent_code,
    branch_status, manager_name, manager_code, dealer_code, region_code, user_id AS approver_user_id,
    branch_id AS approver_branch_id, is_primary, rep_id AS approver_rep_id, user_name AS approver_name
FROM usable_grants
JOIN clean_branches USING (branch_id)
